"""Text files written under given names, each with its lines in order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardflow.session import delete_folder
from cardflow.sources.fs import list_children, move_file, write_text


def write_named_files(lines: DataFrame, files: DataFrame, out_dir: str) -> None:
    """Write one text file per row of ``files``, at its file_name under ``out_dir``.

    ``files`` has file_name and file_no, a number of its own for each name, and
    is read twice, so it must be stored.  ``lines`` has file_name, line_no and
    line.  A file without lines is written empty; null names have no file.

    One task writes each file, as one task wrote the original; its lines are
    sorted with spilling, never held together.  Only names pass through the
    driver, which moves finished files to their places.
    """
    spark = lines.sparkSession
    files = files.where("file_name is not null").select("file_name", "file_no")
    parts = f"{out_dir}/_parts"
    # A numeric partition column keeps the order of lines: for texts Spark would sort again.
    (lines.join(files, "file_name").repartition("file_no")
     .sortWithinPartitions("file_no", "line_no").select("file_no", "line")
     .write.partitionBy("file_no").text(parts))
    for name, number in files.toLocalIterator():
        if ".." in name.split("/"):
            raise ValueError(f"file name leads out of its folder: {name}")
        folder = f"{parts}/file_no={number}"
        written = [f for f in list_children(spark, folder) if f.startswith("part-")]
        if written:
            move_file(spark, f"{folder}/{written[0]}", f"{out_dir}/{name}")
        else:
            write_text(spark, f"{out_dir}/{name}", "")
    delete_folder(spark, parts)
