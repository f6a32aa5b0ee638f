"""Site settings that shape archive output.

The values are fixed per site and enter plans as literals, so Catalyst folds them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# English month names, January first, used for monthly link text such as "June 2014".
ENGLISH_MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


@dataclass(frozen=True)
class Settings:
    """Per-site archive settings.

    base_url:            site address, without a trailing slash.
    pretty_links:        path-style archive URLs (``/2014/06/book/``) instead of query strings.
    published_status:    the status a record needs to appear in archives.
    default_type:        the record type whose URLs carry no type suffix.
    date_format:         Spark datetime pattern for daily and weekly link text.
    month_names:         twelve month names, January first.
    start_of_week:       0 is Sunday, 1 is Monday, ... 6 is Saturday.
    first_week_min_days: days of the new year the first numbered week must hold.
    page_size:           records per archive page.
    week_separator:      markup between the first and last day of a weekly link.
    """

    base_url: str = "https://example.com"
    pretty_links: bool = True
    published_status: str = "publish"
    default_type: str = "post"
    date_format: str = "yyyy/MM/dd"
    month_names: tuple[str, ...] = field(default=ENGLISH_MONTHS)
    start_of_week: int = 1
    first_week_min_days: int = 4
    page_size: int = 10
    week_separator: str = "&#8211;"

    def __post_init__(self) -> None:
        if len(self.month_names) != 12:
            raise ValueError("month_names needs twelve entries")
        if not 0 <= self.start_of_week <= 6:
            raise ValueError("start_of_week must lie in 0..6")
        if not 1 <= self.first_week_min_days <= 7:
            raise ValueError("first_week_min_days must lie in 1..7")
        if self.page_size < 1:
            raise ValueError("page_size must be positive")
        if self.base_url.endswith("/"):
            raise ValueError("base_url must not end in '/'")


DEFAULT = Settings()
