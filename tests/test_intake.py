"""Tests for file ingestion and the scan catalogue."""

import os

import pytest

from tests.support import awkward_study
from tests.support.tables import setting, write_study
from voxelmill.plans import intake
from voxelmill.sinks.store import Store


def test_only_newer_file_replaces_catalogued_scan(spark, tmp_path):
    def make_scan_header(file_id, minute, scan_name="GNG1"):
        arrived_at = awkward_study.START.replace(minute=minute)
        file_fields = {
            "subject_code": "17",
            "file_name": f"DT17_WIP_{scan_name}_SENSE_3_1.PAR",
            "body": f"header {file_id}",
        }
        return {
            "file_id": file_id,
            "session_id": 1,
            "arrived_at": arrived_at,
            **file_fields,
        }

    initial_files = [
        make_scan_header(1, 10),
        make_scan_header(2, 10, "MPRAGE"),
        make_scan_header(3, 10, "_"),
    ]
    for i, (files, expected_id) in enumerate(
        [
            (initial_files, 1),
            (initial_files, 1),
            ([make_scan_header(4, 5)], 1),
            ([make_scan_header(5, 20)], 5),
        ]
    ):
        intake.session_intake(
            spark, write_study(tmp_path / str(i), {"scan_headers": files}), tmp_path
        )
        catalogue_df = (
            Store(spark, tmp_path / "scan_catalogue")
            .read("scans")
            .select("folder", "body")
        )
        assert sorted(catalogue_df.collect()) == [
            ("gng", f"header {expected_id}"),
            ("mprage", "header 2"),
        ]
        assert [
            row.file_id
            for row in Store(spark, tmp_path / "unnamed_scans").read("files").collect()
        ] == [3]
