"""A predicate pushdown barrier that prevents expensive columns from being recomputed."""

from pyspark.sql import DataFrame


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on the given columns, moving them to the end of the schema.

    Catalyst inlines a projected expression into every filter that it pushes below the projection, but it
    can't push a filter below the generator that produces its input. Passing the columns through a
    single-row generator therefore makes parsing or scoring run once per row, however many filters use the
    result. Filters on other columns are still pushed down to the scan.
    """
    column_list = ", ".join(columns)
    return df.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )
