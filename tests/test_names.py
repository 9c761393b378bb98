"""Name-variant groups against a plain-Python grouping of the same names."""

from __future__ import annotations

import re
import unicodedata

from patentlake.functions.text import LEGAL_FORM_WORDS
from patentlake.plans.names import assignee_name_variants, build_assignee_name_variants
from tests.conftest import data_dir


def _key(name: str) -> str:
    text = unicodedata.normalize("NFKD", name)
    text = "".join(ch for ch in text if not unicodedata.combining(ch)).lower().replace(".", "")
    text = re.sub(r"[!-/:-@\[-`{-~]+", " ", text)
    text = re.sub(r"\s+", " ", text).strip()
    words = "|".join(LEGAL_FORM_WORDS)
    return re.sub(rf"(\s+({words}))+$", "", text)


def _expected(rows):
    groups = {}
    for asg, org in rows:
        if org is None or _key(org) == "":
            continue
        groups.setdefault(_key(org), []).append(asg)
    return {
        asg: (min(ids), len(ids)) for ids in groups.values() for asg in ids
    }


def test_groups_match_brute_force(spark):
    for folder in ("sf0.01", "odd"):
        root = data_dir(folder)
        rows = spark.read.parquet(f"{root}/assignee.parquet").select("id", "organization").collect()
        got = {r.asg_str: (r.variant_group, r.variants)
               for r in assignee_name_variants(spark, root).collect()}
        assert got == _expected(rows)


def test_case_suffix_spacing_and_accents(spark):
    # Made-up organisation names.
    names = [("a1", "Société Générale S.A."), ("a2", "SOCIETE  GENERALE"),
             ("a3", "Société Générale, Inc."), ("a4", "Acme Corp."),
             ("a5", "acme corporation"), ("a6", "Acme Widgets"), ("a7", "   "), ("a8", None)]
    df = spark.createDataFrame(names, "id string, organization string")
    got = {r.asg_str: (r.variant_group, r.variants) for r in build_assignee_name_variants(df).collect()}
    assert got == {"a1": ("a1", 3), "a2": ("a1", 3), "a3": ("a1", 3), "a4": ("a4", 2),
                   "a5": ("a4", 2), "a6": ("a6", 1)}
