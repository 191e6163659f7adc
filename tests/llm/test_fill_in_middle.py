"""Fill-in-the-middle outputs against a version that works text by text."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from claimsmith.llm import fill_in_middle as fim
from tests.llm.conftest import ODD, sentence

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text, seed=42, rate=50, suffix_first=80):
    """(units, form, prefix_chars, middle_chars, output) of one text."""
    text, units = text or "", UNIT.findall(text or "")
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= rate:
        return len(units), "plain", None, None, text
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


MADE_UP = [" ", "a", "<P", "<", ">", "P>", "x<M> y", "é  \n\x0b 日本 ", "\x1c \x85 b", "  lead", "trail \t", "<S", "M> <"]


@pytest.mark.parametrize("bytes_at_once", [1, 50, 4_000_000])
def test_outputs_and_restored_texts(spark, documents, monkeypatch, bytes_at_once):
    monkeypatch.setattr(fim, "BYTES_AT_ONCE", bytes_at_once)
    rows = ODD + [(i, MADE_UP[i % len(MADE_UP)] * (1 + i % 3)) for i in range(100, 400)] + [(i, sentence(i)) for i in range(400, 450)]
    made = fim.fill_in_middle(documents(rows).withColumn("form", F.lit("clash")), rate=90)
    found = made.withColumn("restored", fim.restored_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.units, r.form, r.prefix_chars, r.middle_chars, r.output) == plainly(r.doc_id, r.text, rate=90)
        assert r.restored == (r.text or "") and r.row == "x"
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_empty_table_and_damaged_output(spark, documents):
    assert fim.fill_in_middle(documents([])).count() == 0
    damaged = spark.createDataFrame([("no marks", "psm")], "output string, form string")
    with pytest.raises(Exception, match="doesn't hold the marks"):
        damaged.select(fim.restored_text(F.col("output"), F.col("form"))).collect()
