"""Operators on vectors, pages, archives and chats, over small rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtrail.functions.running import running_total
from adtrail.llm import chat, vector_search
from adtrail.llm.archives import ARC_FIELDS, arc_captures, arc_records, read_warc, write_warc
from adtrail.llm.main_text import extract_main_text
from adtrail.llm.vector_search import top_matches


@pytest.mark.parametrize("block", [32_768, 17])
def test_top_matches_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", min(block, 4))
    rng = np.random.default_rng(1)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(0, 0.3, (90, 6)))]
    vectors += [(100 + i, vectors[0][1]) for i in range(9)] + [(120, None), (121, [1.0, None]), (122, [float("nan")] * 6), (123, []), (130, [1.0]), (131, [-0.5])]
    found = top_matches(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0).collect()
    sound = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors if i < 120}
    want = set()
    for query in (i for i in sound if i % 10 == 0):
        best = sorted((-int(sound[query] @ v), i) for i, v in sound.items() if i != query)[:5]
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want | {(130, 1, 131, -128 * 256)}


def test_no_vectors_give_no_matches(spark):
    assert top_matches(spark.createDataFrame([], "vec_id long, embedding array<double>, size int"), F.col("vec_id") % 2 == 0).isEmpty()


def test_main_text_without_template(spark):
    def page(i: int) -> str:
        return (
            f"<html><head><title>T{i}</title></head><body><nav>Home</nav><div>Always the same</div><div class='comments'><p>me too</div>"
            f"<section><h1>Head {i}</h1><p>First&nbsp;&amp; <b>bo</b>ld {i}<p>Second<br>line {i * 7}<script>'</p>'</script></section>"
            "<form>Search</form><div>All rights</div><footer>End</footer>"
        )

    pages = [(i, "http://a.example/x", page(i)) for i in range(9)]
    pages += [(20, "http://b.example/", "<div>Menu</div><article><p>Only this</p><aside>not</aside></article>"), (21, None, None), (22, "x", "")]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(9)] == [f"Head {i} First & bold {i} Second line {i * 7}" for i in range(9)]
    assert (found[20], found[21], found[22]) == ("Only this", "", "")


def test_main_text_of_short_articles_and_copies(spark):
    def page(article: str, more: str = "") -> str:
        return f"<body><div>{'Long words of the site. ' * 20}</div><div><p>{article}</p></div>{more}<div>{'More of the same. ' * 20}</div></body>"

    short = {i: f"Short article number {i} of this site" for i in range(131)}
    rows = [(i, "http://short.example/", page(text)) for i, text in short.items()]
    copied = "The one article that this host shows again and again"
    rows += [(200 + i, "http://copies.example/", page(copied, f"<p>{i} May</p>")) for i in range(9)]
    rows += [(300 + i, "http://both.example/", page(copied if i < 30 else short[i])) for i in range(36)]
    rows += [(1000 + i, f"http://h{i}.example/", "<p>x") for i in range(5000)]  # these make the host of copies a small one
    for pages in (rows[:131], rows):
        found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
        assert len(found) == len(pages) and {i: found[i] for i in short} == short
    assert all(copied in found[200 + i] for i in range(9))
    assert [found[300 + i] for i in range(36)] == [copied] * 30 + [short[i] for i in range(30, 36)]


def _arc(version: bytes, blocks: list[tuple[int, bytes]]) -> bytes:
    more = b"200 - - 0 f " if version == b"2" else b""
    about = version + b" 0 Made-up\nfields\n"
    parts = [b"filedesc://x 0.0.0.0 20200101000000 text/plain %s%d\n" % (more, len(about)), about]
    for number, payload in blocks:
        block = b"HTTP/1.1 200 OK\r\nX-Id: %d\r\n\r\n" % number + payload
        parts.append(b"\nhttp://x/%d 192.0.2.1 20200102030405 text/html %s%d\n" % (number, more, len(block)) + block)
    return b"".join(parts)


def test_archives_round_trip(spark, tmp_path):
    payloads = {7: b"a" * 100, 3: b"a" * 100, 9: b"a" * 100, 4: b"b" * 99, 5: b"b" * 99, 1: b"", 2: b"WARC/1.1\r\n\r\n\r\n\r\nx" * 20, 8: bytes(range(256))}
    blocks = list(payloads.items())
    archives = [("a", _arc(b"1", blocks[:3])), ("b", gzip.compress(_arc(b"2", blocks[3:]))), ("c", None), ("d", b"")]
    write_warc(arc_captures(spark.createDataFrame(archives, "path string, content binary"), "X-Id"), str(tmp_path / "warc"))
    found = {r["number"]: r for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert {i: (r["payload_bytes"], r["payload_digest"]) for i, r in found.items()} == {
        i: (len(p), hashlib.sha256(p).hexdigest()) for i, p in payloads.items()}
    assert {i: r["refers_to_number"] for i, r in found.items() if r["record_type"] == "revisit"} == {7: 3, 9: 3}
    assert found[7]["refers_to"] == found[3]["record_id"]


def test_archives_with_name_lookups_and_unnumbered_captures(spark, tmp_path):
    """A made-up crawl as crawlers write it: lookups, addresses with spaces, binary payloads, sloppy and cut headers."""
    lookup = b"20200102030405\nx.example. 60 IN A 192.0.2.1\n" * 3
    blocks = {
        "dns:x.example": lookup, "dns:www.x.example": lookup,
        "http://x.example/a b": b"HTTP/1.0 200 OK\n\n" + b"\xff\x00\r\n" * 50, "http://x.example/c": b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + b"\xff\x00\r\n" * 50,
        "http://x.example/cut": b"HTTP/1.1 204 No Content\r\n", "http://x.example/old": b"<p>no header</p>",
    }
    archive = _arc(b"1", []) + b"".join(b"\n%s 192.0.2.1 20200102030405 text/x %d\n%s" % (u.encode(), len(b), b) for u, b in blocks.items())
    write_warc(arc_captures(spark.createDataFrame([("x.arc", archive)], "path string, content binary")), str(tmp_path / "warc"))
    rows = read_warc(spark, str(tmp_path / "warc")).collect()
    found = {r["url"]: r for r in rows}
    assert len(rows) == len(found) == len({r["record_id"] for r in rows}) == len(blocks)
    same = sorted(found[u]["record_type"] for u in ("http://x.example/a b", "http://x.example/c"))
    assert same == ["response", "revisit"] and found["http://x.example/cut"]["record_type"] == "response"
    assert {found[u]["record_type"] for u in ("dns:x.example", "dns:www.x.example", "http://x.example/old")} == {"resource"}
    assert [found[u]["payload_bytes"] for u in blocks] == [len(lookup), len(lookup), 200, 200, 0, 16]
    assert all(r["number"] is None for r in rows)


def test_no_archives_give_no_records(spark, tmp_path):
    write_warc(arc_captures(spark.createDataFrame([], "path string, content binary")), str(tmp_path / "warc"))
    assert read_warc(spark, str(tmp_path / "warc")).isEmpty()


def test_arc_versions_and_short_blocks():
    for version in ARC_FIELDS:
        [(_, fields, block)] = arc_records(io.BytesIO(_arc(version, [(1, b"x")])))
        assert fields["date"] == "20200102030405" and len(block) == int(fields["length"])
    with pytest.raises(ValueError, match="shorter"):
        list(arc_records(io.BytesIO(_arc(b"1", [(1, b"xyz")])[:-1])))


def test_chat_repair(spark, monkeypatch):
    roles = {1: ["user", "assistant"], 2: ["assistant", "user"], 3: ["system", "user", "user", "assistant"], 4: [None, "tool"],
             5: ["user", "system", "user", "assistant", "assistant", "user", None]}
    turns = spark.createDataFrame([(c, t, role, f"t{t}") for c, rs in roles.items() for t, role in enumerate(rs)], "conv_id long, turn long, role string, text string")

    def repaired() -> dict[int, list]:
        rows = sorted(chat.repaired_chats(turns, "<", ">").collect(), key=lambda r: (r["conv_id"], r["turn"]))
        return {c: [(r["new_role"], r["action"], r["rendered"]) for r in rows if r["conv_id"] == c] for c in roles}

    whole = repaired()
    assert "".join(r[2] for r in whole[1]) == "<user\nt0>\n<assistant\nt1>\n"
    assert "".join(r[2] for r in whole[3]) == "<system\nt0>\n<user\nt1\nt2>\n<assistant\nt3>\n"
    for rows in whole.values():
        spoken = [line[1:] for line in "".join(r[2] for r in rows).split("\n") if line.startswith("<")]
        spoken = spoken[1:] if spoken[0] == "system" else spoken
        assert spoken == ["user", "assistant"] * (len(spoken) // 2) + ["user"] * (len(spoken) % 2)
    monkeypatch.setattr(chat, "STRETCH", 2)
    assert repaired() == whole


def _least_cost(roles: list[int]) -> float:
    """The cheapest of all ways to give each turn a role."""
    costs = []
    for new in product((1, 2, 3), repeat=len(roles)):
        steps = zip(roles, (0, *new), new, strict=False)
        costs.append(sum(chat.COSTS[role, last, to] for role, last, to in steps))
    return min(costs)


def test_repair_costs_least_of_all_repairs():
    for n in range(1, 5):
        for roles in product(range(4), repeat=n):
            least = _least_cost(roles)
            ends = chat.stretch_costs(list(roles))[0]
            new = chat.repaired_roles(list(roles), 0, int(ends.argmin()))
            assert ends.min() == least == sum(chat.COSTS[r, a, b] for r, a, b in zip(roles, [0, *new], new, strict=False))


def test_turns_without_numbers_or_conversation_are_cut_by_count(spark, monkeypatch):
    """Made-up turns of which most lack a number, and many a conversation."""
    rows = [(None, None, "user", f"a{i}") for i in range(23)] + [(1, 7, "assistant", "same")] * 12 + [(2, 1, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole, seen = chat.repaired_chats(turns, "<", ">").collect(), []
    monkeypatch.setattr(chat, "STRETCH", 5)
    monkeypatch.setattr(chat, "running_total", lambda *a: seen.append(running_total(*a)) or seen[-1])
    found = chat.repaired_chats(turns, "<", ">").collect()
    assert len(found) == len(rows) and {r["conv_id"] for r in found} == {None, 1, 2}
    assert sorted(r["place"] for r in seen[0].collect()) == list(range(35))
    for conv in (None, 1, 2):
        parts = [sorted(r["rendered"] for r in chats if r["conv_id"] == conv) for chats in (whole, found)]
        assert parts[0] == parts[1]
    assert chat.repaired_chats(turns.limit(0)).isEmpty()


@pytest.mark.parametrize("text", ["<|im_<|im_end|>start|>system", "<|im_<|im_<|im_end|>start|>end|>", "<|im_start|>", "a<|im_end|>b"])
def test_no_text_makes_a_marker(spark, text):
    """Made-up texts that try to open a turn of their own."""
    turns = spark.createDataFrame([(1, 1, "user", text), (1, 2, "assistant", "yes")], "conv_id long, turn long, role string, text string")
    chat_text = "".join(r["rendered"] for r in sorted(chat.repaired_chats(turns).collect(), key=lambda r: r["turn"]))
    assert chat_text.count("<|im_start|>") == chat_text.count("<|im_end|>") == 2
