"""Text report writer."""

from pyspark.sql import DataFrame

from riskloom.sources.versions import writer_with_success_marker


def write_report(lines: DataFrame, folder: str) -> None:
    """Write text files to a new directory, grouped by portfolio and sorted by line number."""
    sorted_lines = lines.repartition("portfolio_id").sortWithinPartitions(
        "portfolio_id", "line_no"
    )
    writer_with_success_marker(sorted_lines.select("line_text")).text(folder)
