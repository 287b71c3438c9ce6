"""What the jobs return for the given tables, against plain Python over the same rows."""

import hashlib
import re
import zlib

from adrank.llm import jobs

ASSIGNED = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"


def known_secrets(text):
    """Spans of the known kinds, by start and then kind."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGNED, text, re.ASCII) if len(m[1]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(("assign", "access", "hex")[kind], start, end) for start, kind, end in sorted(found)]


def test_secret_findings(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in jobs.read(spark, folder, "documents").select("doc_id", "text").collect()}
    found = jobs.secret_findings(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        known = known_secrets(texts[r.doc_id])
        kinds = [kind for kind, *_ in known]
        written = [":".join(map(str, span)) for span in known]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(kinds.count(kind) for kind in ("assign", "access", "hex"))
        assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert [span for span in r.spans.split(",") if span and not span.startswith("random")] == written


def test_quality_scores(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    ids = [r.doc_id for r in jobs.read(spark, folder, "documents").select("doc_id").collect()]
    found = jobs.quality_scores(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(ids)
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
