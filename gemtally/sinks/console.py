"""Console sink for printing DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit


def print_rows(
    df: DataFrame, max_rows: int | None = None, title: str | None = None
) -> None:
    """Print all rows, or the first ``max_rows``, without truncation, fetching one partition at a time.

    Prints nothing if ``title`` is set and ``df`` is empty.
    """
    if title and df.isEmpty():
        return
    print(*filter(None, [title, f"|{'|'.join(df.columns)}|"]), sep="\n")
    renamed = df.toDF(*map(str, range(len(df.columns))))
    cells = (
        coalesce(renamed[name].cast("string"), lit("NULL")) for name in renamed.columns
    )
    lines = renamed.select(concat_ws("|", *cells))
    for (line,) in (
        lines if max_rows is None else lines.limit(max_rows)
    ).toLocalIterator():
        print(f"|{line}|")
