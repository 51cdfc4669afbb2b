"""Column-expression builders (all JVM-side, codegen friendly)."""

from cohortlab.functions.columns import (
    age_band, band_order, fuse_any_yes, is_sentinel, nullify_sentinel, recode_nonresponse, round_half_up, row_mean,
    safe_ratio,
)

__all__ = ["age_band", "band_order", "fuse_any_yes", "is_sentinel", "nullify_sentinel", "recode_nonresponse",
           "round_half_up", "row_mean", "safe_ratio"]
