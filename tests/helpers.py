from pyspark.sql import DataFrame

from shopflow.sources.schemas import RAW_EVENT_COLUMNS, RAW_EVENTS


def events(spark, rows: list[dict]) -> DataFrame:
    """Raw event rows from dicts; absent fields are null."""
    names = [n for n, _ in RAW_EVENT_COLUMNS]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_EVENTS)


def rows(df: DataFrame, *cols) -> list[tuple]:
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=repr)
