"""Clean, audit and analyse archives of water-quality measurements on Spark."""

from clearwell.operators.cleaning import assess_rows, clean_rows, clean_table
from clearwell.plans.dataset import final_rows
from clearwell.plans.loading import load_archive
from clearwell.plans.maintenance import MaintainedDataset
from clearwell.plans.options import BuildOptions
from clearwell.plans.refresh import Refresh, refresh_from_folder
from clearwell.reports.releases import release_differences
from clearwell.rules import DEFAULT_RULES, Rules, UnitRule
from clearwell.session import get_session, local_session
from clearwell.sinks.tables import read_report
from clearwell.sources.csv_scan import scan_archive

__all__ = [
    "DEFAULT_RULES",
    "BuildOptions",
    "MaintainedDataset",
    "Refresh",
    "Rules",
    "UnitRule",
    "assess_rows",
    "clean_rows",
    "clean_table",
    "final_rows",
    "get_session",
    "load_archive",
    "local_session",
    "read_report",
    "refresh_from_folder",
    "release_differences",
    "scan_archive",
]
