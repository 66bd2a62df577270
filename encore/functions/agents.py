"""Browser family and operating system from user-agent text, by ordered token tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operating systems: the first token found in the user agent decides (case-sensitive).
OS_TOKENS = [("iPhone", "iOS"), ("Android", "Android"), ("Windows", "Windows"), ("Mac OS X", "macOS"), ("Linux", "Linux")]

# Browsers: the first rule whose token is found decides (case-sensitive).
BROWSER_TOKENS = [(("Firefox/",), "Firefox"), (("Chrome/",), "Chrome"), (("Safari/", "Mobile/"), "Safari")]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def os_family(agent: Column | str) -> Column:
    """Operating system named by the first OS token found in the user agent; Other when none or null."""
    agent = _col(agent)
    out = None
    for token, name in OS_TOKENS:
        cond = F.coalesce(agent.contains(token), F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit("Other"))


def browser_family(agent: Column | str) -> Column:
    """Browser family named by the first browser rule whose token is found; Other when none or null."""
    agent = _col(agent)
    out = None
    for tokens, name in BROWSER_TOKENS:
        cond = None
        for t in tokens:
            c = F.coalesce(agent.contains(t), F.lit(False))
            cond = c if cond is None else cond | c
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit("Other"))
