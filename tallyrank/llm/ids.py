"""Sets of document ids that decide which texts stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.session import cut_lineage

MOST_SENT = 1_000_000


def id_set(found: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """The different ids of ``found (doc_id)``, ready to be joined to whole documents.

    They are counted first. Up to ``most_sent`` (8 MB) go to every task, so that the
    texts stay where they are; a larger set is left to a join that shuffles both sides.
    Null ids are left out.
    """
    ids = cut_lineage(found.select("doc_id").where("doc_id is not null").distinct())
    return F.broadcast(ids) if ids.count() <= most_sent else ids
