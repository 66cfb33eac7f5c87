"""Source API configuration: base URLs, page sizes, indicators and year ranges."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from yearbook.functions.scalars import lenient_int
from yearbook.sources.scratch import collect_bounded

SETTINGS_FIELDS = {
    "api_base_url": "string",
    "per_page": "string",
    "indicators": "array<string>",
    "date_range_start": "string",
    "date_range_end": "string",
}
MAX_SOURCES = 1_000


@dataclass(frozen=True)
class SourceSettings:
    """Settings for one source. Numeric values that cannot be parsed are ``None``."""

    base_url: str
    per_page: int | None
    indicators: tuple[str, ...]
    first_year: int | None
    last_year: int | None


def read_settings(settings_df: DataFrame) -> list[SourceSettings]:
    """Parse the sources in a settings table or JSON document. Numbers may be given as strings."""
    typed_df = settings_df.select(
        "api_base_url",
        lenient_int("per_page"),
        "indicators",
        lenient_int("date_range_start"),
        lenient_int("date_range_end"),
    )
    return [
        SourceSettings(
            url, per_page, _deduplicate_codes(codes or ()), first_year, last_year
        )
        for url, per_page, codes, first_year, last_year in collect_bounded(
            typed_df, MAX_SOURCES, "sources"
        )
    ]


def get_configured_indicators(sources: Iterable[SourceSettings]) -> tuple[str, ...]:
    """Return the distinct indicator codes across all sources."""
    return _deduplicate_codes(code for source in sources for code in source.indicators)


def _deduplicate_codes(codes: Iterable[str | None]) -> tuple[str, ...]:
    return tuple(dict.fromkeys(code for code in codes if code is not None))
