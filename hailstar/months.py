"""Calendar months, the granularity at which trip files are published, loaded and replaced."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

# Columns that identify a stored row's monthly source file.
SOURCE_MONTH = ("source_year", "source_month")


class Month(NamedTuple):
    year: int
    month: int

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse a month in ``YYYY-MM`` format."""
        parsed = datetime.strptime(text, "%Y-%m")
        return cls(parsed.year, parsed.month)

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @property
    def start(self) -> datetime:
        return datetime(self.year, self.month, 1)

    def plus(self, months: int) -> Month:
        year, month = divmod(self.year * 12 + self.month - 1 + months, 12)
        return Month(year, month + 1)


def month_range(first: Month, last: Month) -> list[Month]:
    """Return the months from ``first`` to ``last`` inclusive; empty if ``first`` is later."""
    count = (last.year - first.year) * 12 + last.month - first.month + 1
    return [first.plus(offset) for offset in range(count)]
