"""Sharing the detail archive without telling who its members are."""

from __future__ import annotations

import hmac
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python workers need not have this package installed: its task code is
# shipped with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Columns that name or show a member.
PERSONAL = ["member_name", "photo", "member_id"]


def with_member_tokens(archive: DataFrame, secret: str) -> DataFrame:
    """``archive`` without members' names, photos and ids, but with a token for each id.

    The token is an HMAC-SHA256 of the id under ``secret``: equal for equal ids and
    secrets, and not to be guessed by trying ids. Null ids have none. The secret
    travels inside the task's function, so no plan, log or table shows it.
    """
    if not secret:
        raise ValueError("give a secret text; without one, tokens could be guessed by trying ids")
    key = secret.encode()

    @F.pandas_udf("string")
    def member_token(ids: pd.Series) -> pd.Series:
        return ids.map(lambda member: hmac.digest(key, member.encode(), "sha256").hex(), na_action="ignore")

    kept = [c for c in archive.columns if c not in PERSONAL and c != "batch_id"]
    return archive.select(*kept, member_token("member_id").alias("member_token"), "batch_id")
