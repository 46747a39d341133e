"""Write a landing folder of text files from a lines table, for file tests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_landing(lines: DataFrame, root: str) -> list[str]:
    """Write each file of ``lines`` (file_path, line_no, line) under ``root``."""
    paths = [r["file_path"] for r in lines.select("file_path").distinct().collect()]
    for p in paths:
        rows = lines.where(F.col("file_path") == p).orderBy("line_no").select("line").collect()
        dest = os.path.join(root, p)
        os.makedirs(os.path.dirname(dest), exist_ok=True)
        with open(dest, "w", encoding="utf-8", newline="") as out:
            out.write("".join(r["line"] + "\n" for r in rows))
    return paths
