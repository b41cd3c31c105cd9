"""Report sinks: named report tables as header-bearing text and Parquet, nested rows as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sink_reports(reports: dict[str, DataFrame], out_dir: str, formats=("csv", "parquet")) -> dict[str, str]:
    """Write each report to `<out_dir>/<name>/<format>`, replacing an earlier export.

    Text copies are UTF-8, comma separated, with a header row, and keep leading and
    trailing blanks of text values.  Returns the folders.
    """
    written = {}
    for name, df in reports.items():
        base = f"{out_dir.rstrip('/')}/{name}"
        for fmt in formats:
            path = f"{base}/{fmt}"
            w = df.write.mode("overwrite")
            if fmt == "csv":
                (w.option("header", "true").option("encoding", "UTF-8")
                  .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
                  .csv(path))
            elif fmt == "json":
                sink_json(df, path)
            else:
                w.parquet(path)
        written[name] = base
    return written


def sink_json(df: DataFrame, path: str) -> None:
    """Serialise rows as JSON lines, nested fields and nulls included."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
