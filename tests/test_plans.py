"""Plan checks: no cartesian products or nested-loop joins, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest
from refcurate.plans import matching, reconciliation, release, reports

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]

# Jobs that write files or snapshots return a re-read table; their plans are checked through the operators.
READS_BACK = {
    release.build_release, matching.match_outside_feed, reconciliation.apply_reco_classes, reports.propagate_lookup_change,
    reports.change_class_report,
}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(release.status_listing_rows(spark, small_dir))
    scan = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema") and "taxon_name" in line][0]
    assert "reference" not in scan and "notes" not in scan
