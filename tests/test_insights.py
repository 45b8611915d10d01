"""Context rendering, prompt selection and resumable generation."""

from __future__ import annotations

import os
import tempfile

import pytest
from panelbeam.plans.commentary import answer_prompts
from panelbeam.sources.tables import read_table


def test_answers_are_stored_once_and_reused(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="panelbeam-gen-"), "answers")
    prompts = spark.createDataFrame(
        [("v", c, "sys", f"context {c}") for c in "ABC"],
        "prompt_version string, indicator_code string, system_prompt string, context string",
    )

    def factory():
        return lambda system, context: f"reply to {context}"

    first = answer_prompts(spark, prompts.where("indicator_code != 'C'"), factory, store)
    assert first.count() == 2

    def failing_factory():
        def model(system, context):
            if context != "context C":
                raise AssertionError("called for a stored prompt")
            return "reply to context C"

        return model

    second = {r.indicator_code: r.response for r in answer_prompts(spark, prompts, failing_factory, store).collect()}
    assert second == {c: f"reply to context {c}" for c in "ABC"}


def plain_briefing(rows, focus, peers, max_chars):
    names = ["country_name", "indicator_code", "first_period", "last_period", "first_value", "last_value", "pct_growth", "growth_rank"]
    text = lambda v: "null" if v is None else f"{v:.6f}" if isinstance(v, float) else str(v)
    by_key, blocks = {(r["indicator_code"], r["country_name"]): r for r in rows}, []
    for code in sorted({c for c, n in by_key if n == focus}):
        lines = []
        for name in (focus, *peers):
            if r := by_key.get((code, name)):
                pct = r["pct_growth"]
                kind = None if pct is None else "declining" if pct < -1 else "stagnant" if pct <= 1 else "accelerated" if pct >= 5 else "growing"
                lines.append("|".join([*(text(r[n]) for n in names), text(kind)]))
        section = "\n".join(lines)
        if blocks and len(blocks[-1]) + 1 + len(section) <= max_chars:
            blocks[-1] += "\n" + section
        else:
            blocks.append(section)
    return list(enumerate(blocks, 1))
