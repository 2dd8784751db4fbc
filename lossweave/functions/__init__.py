"""Native Column expressions shared by the operators (no Python in the plan)."""

from lossweave.functions.numeric import (
    keyed_normal,
    normal_cdf,
    normal_log_density,
    normal_sf,
    inv_gamma_log_density,
    log_normal_density_sum,
)

__all__ = [
    "keyed_normal",
    "normal_cdf",
    "normal_log_density",
    "normal_sf",
    "inv_gamma_log_density",
    "log_normal_density_sum",
]
