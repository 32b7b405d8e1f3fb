import hashlib
import heapq
import random
import re

from sponsorlab.llm import conversations
from sponsorlab.llm.conversations import EditSearch

SCHEMA = "conv_id long, turn long, role string, text string, audit string, copy int"
ROLE_ORDER = re.compile("(s?(ua)+)?")


def plain_edits(roles, faults):
    """Cheapest edits by trying all of them in order of cost, then of letters. What
    can follow depends on the place and the last role only."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, place, given = heapq.heappop(waiting)
        if (place, given[-1:]) in seen:
            continue
        if place == len(roles) and ROLE_ORDER.fullmatch(given):
            return cost, letters
        if not any(ROLE_ORDER.fullmatch(given + rest) for rest in ("", "a", "ua")):
            continue
        seen.add((place, given[-1:]))
        for role in "ua":
            heapq.heappush(waiting, (cost + 3, letters + "I", place, given + role))
        if place < len(roles):
            heapq.heappush(waiting, (cost + 4, letters + "D", place + 1, given))
            if faults[place] not in "bd":
                extra = 3 * (faults[place] == "t")
                heapq.heappush(waiting, (cost + extra, letters + "K", place + 1, given + roles[place]))
                for role in "ua":
                    heapq.heappush(waiting, (cost + extra + 3, letters + "R", place + 1, given + role))


def test_search_finds_the_first_of_the_cheapest_edits():
    rng = random.Random(3)
    for _ in range(400):
        size = rng.randint(0, 7)
        roles, faults = ("".join(rng.choices(letters, k=size)) for letters in ("suaua-", "----tbd"))
        assert EditSearch(roles, faults).cheapest() == plain_edits(roles, faults), (roles, faults)


def test_stretches_do_not_change_the_edits(monkeypatch):
    rng = random.Random(4)
    chats = [["".join(rng.choices(letters, k=120)) for letters in ("suaua-", "-----tbd")] for _ in range(20)]
    whole = [EditSearch(*chat).cheapest() for chat in chats]
    monkeypatch.setattr(conversations, "STRETCH", 5)
    assert [EditSearch(*chat).cheapest() for chat in chats] == whole
    long = EditSearch("ua" * 100_000 + "u", "-" * 200_001).cheapest()
    assert long[0] == 3 and long[1] == "K" * 200_001 + "I"


def repaired(spark, rows):
    turns = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA)
    repairs = conversations.find_repairs(turns)
    texts = {}
    for r in sorted(conversations.repaired_turns(turns, repairs).collect(), key=lambda r: (r.conv_id or 0, r.turn)):
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.repaired_digests(turns, repairs).collect()}
    reports = {r.conv_id: r for r in repairs.collect()}
    assert digests == {c: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in texts.get(c, [])).encode()).hexdigest()
                       for c in reports}
    return reports, texts


def test_faults_and_edits_of_small_chats(spark):
    # Made-up chats, each with known faults.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because.\n"),
            (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 3, "assistant", "It stops here"),
            (3, None, "user", None), (3, None, None, " \t"),
            (4, 5, "assistant", "Hello!"), (4, 7, "tool", "42."),
            (None, 1, "user", "Alone.")]
    reports, texts = repaired(spark, rows)
    found = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in reports.items()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 1, 7, "KDK"), 3: (0, 2, 0, 0, 1, 8, "DD"),
                     4: (1, 0, 0, 0, 1, 6, "RR"), None: (0, 0, 0, 0, 0, 3, "KI")}
    assert texts[1] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "Because.\n")]
    assert texts[2] == [("user", "Why?"), ("assistant", "It stops here")]
    assert 3 not in texts and texts[None] == [("user", "Alone."), ("assistant", "")]


def test_long_chats_and_empty_tables(spark):
    # A made-up chat of many turns, some of them blank.
    rows = [(8, n, "assistant" if n % 2 else "user", "" if n % 50 == 7 else f"Turn {n}.") for n in range(30_000)]
    reports, texts = repaired(spark, rows + [(9, 0, "user", "x" * 300_000 + "."), (9, 1, "assistant", "Yes.")])
    assert reports[8].blank == 600 and len(reports[8].audit) >= 30_000
    assert [role for role, _ in texts[8]] == ["user", "assistant"] * (len(texts[8]) // 2)
    assert reports[9].audit == "KK"
    assert repaired(spark, []) == ({}, {})
