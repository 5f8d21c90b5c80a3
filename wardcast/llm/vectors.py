"""Embeddings quantized to integer arrays, so that sums and products are exact."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# True if the ``vector`` column is non-null and has no null components.
NO_NULL_COMPONENTS_EXPR = "forall(vector, _component -> _component IS NOT NULL)"


def quantize(vector_expr: str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is not finite. Overflowing 64 bits is an error."""
    scaled_expr = f"CAST(_x AS DOUBLE) * {scale}"
    return expr(
        f"""transform({vector_expr}, _x -> CASE
        WHEN abs({scaled_expr}) < {2.0**63!r}D THEN floor({scaled_expr})
        WHEN abs(_x) < double('inf') THEN raise_error('a quantized component exceeds 64 bits') END)"""
    )
