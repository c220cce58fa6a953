"""Column-level helpers that stay inside Spark's JVM expressions."""

from journeystats.functions.dates import is_valid_yyyymmdd, parse_yyyymmdd
from journeystats.functions.distributions import (
    chi2_upper_tail,
    f_upper_tail,
    normal_two_sided,
    student_t_two_sided,
    log_gamma,
)
from journeystats.functions.recode import (
    binary_recode,
    category_codes,
    one_vs_rest_code,
    relabel_levels,
)

__all__ = [
    "binary_recode",
    "category_codes",
    "chi2_upper_tail",
    "f_upper_tail",
    "is_valid_yyyymmdd",
    "log_gamma",
    "normal_two_sided",
    "one_vs_rest_code",
    "parse_yyyymmdd",
    "relabel_levels",
    "student_t_two_sided",
]
