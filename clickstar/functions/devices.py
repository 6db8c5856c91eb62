"""Device classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickstar.functions.text import strip_unicode


def _norm(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(strip_unicode(F.coalesce(c, F.lit(""))))


def device_type(browser: Column | str = "browser", os: Column | str = "os") -> Column:
    """'mobile', 'desktop' or 'unknown' for a browser and os pair.

    NULL counts as ''; both sides are lower-cased and stripped first. The first
    matching rule wins:

    1. a mobile browser on a Windows os is inconsistent: 'unknown';
    2. a mobile browser, or an os that is exactly 'android': 'mobile';
    3. both values present: 'desktop';
    4. otherwise 'unknown'.
    """
    b, o = _norm(browser), _norm(os)
    mobile_browser = b.contains("mobile")
    return (
        F.when(mobile_browser & o.contains("windows"), F.lit("unknown"))
        .when(mobile_browser | (o == F.lit("android")), F.lit("mobile"))
        .when((b != F.lit("")) & (o != F.lit("")), F.lit("desktop"))
        .otherwise(F.lit("unknown"))
    )
