"""Build options that control test selection and which outputs are written."""

from __future__ import annotations

from dataclasses import dataclass

from clearwell.operators.selection import MIN_TEST_COUNT
from clearwell.rules import DEFAULT_RULES, Rules

FULL = "full"
ELECTROCHEMISTRY = "electrochemistry"
MODES = (FULL, ELECTROCHEMISTRY)


@dataclass(frozen=True)
class BuildOptions:
    """Configuration for a build.

    Attributes:
        mode: ``full`` keeps every frequent test; ``electrochemistry`` keeps the sensing panel.
            Case and surrounding whitespace are ignored.
        min_test_count: Minimum raw row count per test in full mode. Zero or less keeps all tests.
        flag_outliers: Whether the dataset has an ``outlier_flag`` column.
        generate_stats: Whether to write the statistics tables.
        generate_qa_report: Whether to write the quality tables.
        save_log: Whether to write the processing log and the audit tables.
        count_rows: Whether to return the audit counts even without a log.
        rules: The cleaning rules.
    """

    mode: str = FULL
    min_test_count: int = MIN_TEST_COUNT
    flag_outliers: bool = True
    generate_stats: bool = True
    generate_qa_report: bool = True
    save_log: bool = True
    count_rows: bool = True
    rules: Rules = DEFAULT_RULES

    def __post_init__(self) -> None:
        mode = self.mode.strip().lower()
        if mode not in MODES:
            raise ValueError(
                f"Unknown mode {self.mode!r}; choose one of {', '.join(MODES)}"
            )
        object.__setattr__(self, "mode", mode)

    @property
    def drops_rare_tests(self) -> bool:
        """Whether tests are filtered by their raw row counts."""
        return self.mode == FULL and self.min_test_count > 0


DEFAULT_OPTIONS = BuildOptions()
DATASET_ONLY = BuildOptions(
    generate_stats=False, generate_qa_report=False, save_log=False, count_rows=False
)
