"""Named dataflows: DataFrame in, DataFrame out, no paths and no side effects."""
