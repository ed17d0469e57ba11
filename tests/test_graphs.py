"""Graph jobs against brute-force answers: union-find, dense SVD, all-pairs Jaccard."""

from __future__ import annotations

import re
from datetime import datetime

import numpy as np
import pytest
from reviewlake.plans.sqlbase import ENTITY_CTE, with_ctes

LINKS_SQL = with_ctes(ENTITY_CTE) + """
SELECT t_user_id, t_business_id FROM e
WHERE kind = 'review' AND t_user_id <> '' AND t_business_id <> ''
"""

TEXTS_SQL = with_ctes(ENTITY_CTE) + """
SELECT t_review_id, arg_max(t_text, (loaded_at, t_text)) FROM e
WHERE kind = 'review' AND t_review_id <> '' GROUP BY 1
"""


def test_hits_tell_close_businesses_apart(spark):
    from reviewlake.operators.graph import hits

    # Made-up links: two separate businesses, reviewed 1,000 and 999 times by one user each.
    links = spark.createDataFrame([("u1", "b1", 1000), ("u2", "b2", 999)],
                                  "src string, dst string, w int")
    for scores in hits(links):
        assert [round(r.score, 6) for r in scores.orderBy(scores.columns[0]).collect()] == [1, 0]
    assert [s.count() for s in hits(links.where("w < 0"))] == [0, 0]


def _shingles(text: str) -> set[str]:
    w = [x for x in re.split(r"[^\w]+|_", text.lower()) if x]
    return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)} if len(w) >= 3 else set()
