"""Business rules of the TV reports, as column predicates.

Constants are the defaults of the reports; each predicate takes its values as
arguments so a caller can vary them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtrack.functions.text import _col

# The main web site whose outcomes are reported.
MAIN_SITE_ID = 3713

# Sub-channels whose registrations, sign-ups and kit sales count as TV-driven.
# The second "Paid Search" spelling uses an en dash (U+2013); the hyphen spelling does not count.
TV_SUBCHANNELS = ("Unknown", "Paid Search – Brand", "Direct", "Paid Search Brand")

# Sub-channels that count for sign-ups in addition to TV_SUBCHANNELS.
SIGNUP_EXTRA_SUBCHANNELS = ("Web Property",)

# Entry user types whose visits are TV-relevant.
TV_USER_TYPES = (0, 5, 6, 7, 8, 10, 11)

# Visit traffic types of the two brands.
CORE_BRAND = "core brand"
DNA_BRAND = "dna brand"

# Creative messages reported separately.
MESSAGES = ("ACOM", "DNA", "DUAL")

# Earliest airing day of the weekly grid, and earliest visit of the outcome reports.
WEEKLY_GRID_START = "2017-09-01"
VISITS_START = "2016-01-01"


def is_ntv(category, cbs) -> Column:
    """National (NTV) buy segment of the weekly grid.

    Fixed national-cable buys, or fixed and direct-response buys on national
    broadcast and syndication.  Only the category is lower-cased.
    """
    cat = F.lower(_col(category))
    cbs = _col(cbs)
    return ((cat == "fixed") & (cbs == "National Cable")) | (
        cat.isin("fixed", "dr") & cbs.isin("National Broadcast", "Syndication")
    )


def is_drtv(category, cbs) -> Column:
    """Direct-response (DRTV) segment: category exactly ``DR`` on national cable."""
    return (_col(category) == "DR") & (_col(cbs) == "National Cable")


def is_monthly_ntv(category) -> Column:
    """The monthly report's national rule, which ignores the network class."""
    return F.lower(_col(category)) == "fixed"


def is_monthly_drtv(category) -> Column:
    """The monthly report's direct-response rule: category exactly ``DR``."""
    return _col(category) == "DR"


def is_tv_subchannel(subchannel, channels=TV_SUBCHANNELS) -> Column:
    """True when the sub-channel is exactly one of ``channels``; NULL gives false."""
    return F.coalesce(_col(subchannel).isin(*channels), F.lit(False))


def is_tv_signup_subchannel(subchannel) -> Column:
    """Sub-channels that count for sign-ups: the TV ones plus ``Web Property``."""
    return is_tv_subchannel(subchannel, TV_SUBCHANNELS + SIGNUP_EXTRA_SUBCHANNELS)
