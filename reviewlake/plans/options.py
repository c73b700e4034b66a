"""Load options and write modes."""

from dataclasses import dataclass
from datetime import date

MERGE, REPLACE, APPEND = WRITE_MODES = ("merge", "replace", "append")


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading landed responses into bronze, validated before anything is written.

    Attributes:
        mode: 'merge' upserts reviews by url and catalog rows by SKU, 'replace' overwrites the
            tables with the batch, and 'append' adds the batch regardless of keys.
        max_pages: Read each listing from page 1 up to this page. None reads every landed fetch.
        include_ratings: Whether to load catalog ratings. If False, the stored catalog is unchanged.
        period_days: Use only lookups made for this period. None or 0 uses all of them.
        since: Earliest review creation date to load (UTC, inclusive).
        until: Latest review creation date to load (UTC, inclusive).
        batch_id: Idempotency key; a warehouse loads each batch id once. Required in append mode,
            where a retry is otherwise indistinguishable from deliberately adding the rows again.
        per_merchant: Include the requesting merchant in each merge key, so that merchants who share
            a url or a SKU do not overwrite each other.
        keep_later: In a merge, keep a stored row that arrived after the incoming row, so that
            batches can be loaded out of order. Otherwise the incoming row always overwrites it.
    """

    mode: str = MERGE
    max_pages: int | None = None
    include_ratings: bool = True
    period_days: int | None = None
    since: date | None = None
    until: date | None = None
    batch_id: str | None = None
    per_merchant: bool = False
    keep_later: bool = False

    def __post_init__(self) -> None:
        if self.mode not in WRITE_MODES:
            raise ValueError(
                f"Unknown write mode {self.mode!r}; use {' or '.join(WRITE_MODES)}"
            )
        if self.mode == APPEND and not self.batch_id:
            raise ValueError(
                "Appending needs a batch_id, so that a restart adds the batch once"
            )
        if self.max_pages is not None and self.max_pages < 1:
            raise ValueError(f"max_pages must be at least 1, not {self.max_pages}")

    def merge_key(self, column: str) -> list[str]:
        """Return the merge key columns for a table keyed by `column`."""
        return ["request_merchant", column] if self.per_merchant else [column]
