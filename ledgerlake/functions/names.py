"""Person-name helpers used by the report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(last: Column | str, first: Column | str, patronymic: Column | str) -> Column:
    """Surname, first name and patronymic joined by single spaces.

    NULL parts are skipped (``concat_ws`` does this, where ``concat`` would
    return NULL); parts are used as stored.  All parts NULL gives ''.
    """
    return F.concat_ws(" ", last, first, patronymic)
