"""Lines on many sites go, except in one document; everything else stays."""

from __future__ import annotations

from collections import defaultdict

from cellarbook.llm.line_dedup import without_boilerplate

SCHEMA = "doc_id long, source string, text string, line string"


def test_only_widespread_lines_go(spark):
    rows = []
    for i in range(120):
        lines = [f"own line {i}", "on every site", f"  on {i % 30 % 12} sites ", "", f"own end {i}"]
        lines += ["same site only"] * (i % 20 == 3) + [f"at {k} sites" for k in (4, 5, 6, 7) if i % 20 < k]
        rows.append((i, f"site{i % 20}" if i % 20 else None, "\n".join(lines), "extra"))
    rows += [(200, "site1", None, None), (201, "site1", "", None), (202, "site2", "\n\n", None), (203, "s", "x" * 200_000, "")]
    sites, found = defaultdict(set), defaultdict(int)
    for _, site, text, _ in rows:
        for line in (text or "").split("\n"):
            sites[line.strip()].add(site)
    result = {r.doc_id: r for r in without_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(result) == len(rows)
    for doc_id, _, text, extra in rows:
        assert result[doc_id].line == extra
        if text is None:
            assert result[doc_id].text is None
            continue
        left = result[doc_id].text.split("\n")
        usual = [x for x in text.split("\n") if not x.strip() or len(sites[x.strip()]) <= 5]
        assert [x for x in left if x in usual] == usual
        assert result[doc_id].removed_lines == len(text.split("\n")) - len(left)
        for line in set(left) - set(usual):
            found[line.strip()] += 1
    assert dict(found) == {k: 1 for k, v in sites.items() if k and len(v) > 5}


def test_empty_table(spark):
    assert without_boilerplate(spark.createDataFrame([], SCHEMA)).count() == 0
