"""Helpers for writing files to a drop folder and getting the batch job results for the same files."""

from pathlib import Path
from urllib.parse import quote_plus

import pandas as pd


def write_drop_file(folder: Path, row: dict) -> Path:
    """Write a ``log_drops`` or ``scan_headers`` row to a file, encoding its metadata in the file name."""
    subdir, subject = (
        ("parrecs", row["subject_code"])
        if "subject_code" in row
        else ("behavior", str(row["subject_id"]))
    )
    timestamp = row["arrived_at"].isoformat().replace(":", "_")
    file_name = f"{row['file_id']},{timestamp},{quote_plus(subject)},{quote_plus(row['file_name'])}.txt"
    return write_atomically(
        folder / str(row["session_id"]) / subdir / file_name, row["body"] or ""
    )


def write_atomically(path: Path, text: str) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(".upload")
    temp_path.write_bytes(text.encode())
    return temp_path.rename(path)
