"""Semantic presets.

``PARITY`` reproduces the historical behaviour of the funnel pipeline, quirks included:
missing text becomes the string ``'None'``, unreadable flags read as true, target dates are
read month first, the daily table joins targets without the account and is appended on each
run.  ``CORRECTED`` keeps NULLs, reads unreadable flags as false, reads target dates day
first, joins targets on the lead's own account and reloads delivery tables idempotently.
Each difference is an ordinary parameter of the operators, so other mixes are possible.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Preset:
    name: str
    null_text: str | None      # text written in place of NULL in text columns; None keeps NULL
    flag_default: bool         # value of a flag that is NULL, empty or unreadable
    target_date_format: str    # pattern of the targets' reference date
    join_on_account: bool      # daily rows join the targets of their own account only
    append_daily: bool         # the daily table is appended to instead of reloaded

    def table(self, name: str) -> str:
        """Each preset writes tables of its own, so rows of the two never mix."""
        return name if self.name == "parity" else f"{name}_{self.name}"


PARITY = Preset("parity", null_text="None", flag_default=True,
                target_date_format="M/d/yyyy", join_on_account=False, append_daily=True)
CORRECTED = Preset("corrected", null_text=None, flag_default=False,
                   target_date_format="d/M/yyyy", join_on_account=True, append_daily=False)
