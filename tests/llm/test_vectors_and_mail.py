"""Vector searches against brute force, and conversations rebuilt from made-up mail."""

from __future__ import annotations

import numpy as np
import pytest

from atelier.llm.inner_products import largest_inner_products
from atelier.llm import nearest_neighbours as graph_search
from atelier.llm.nearest_neighbours import nearest_neighbours
from atelier.llm.quotations import link_conversations

MAIL = "message_id long, mailbox long, sent long, text string, depth string"


@pytest.fixture(scope="module")
def vectors(spark):
    values = np.random.default_rng(5).normal(size=(400, 12)).round(2).tolist()
    values[7] = values[8]  # a tie
    odd = [None, [0.0] * 12, [float("nan")] * 12, [None] * 12, [float("inf")] + [0.0] * 11]
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(values + odd)], "vec_id long, embedding array<double>, part string")


def brute(vectors, score, nonzero):
    rows = {r["vec_id"]: r["embedding"] for r in vectors.collect() if r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"])}
    rows = {i: np.array(v) for i, v in rows.items() if not nonzero or any(v)}
    return {q: sorted((-score(rows[q], v), i) for i, v in rows.items() if i != q)[:5] for q in rows if q % 50 == 0}


def test_inner_products_equal_brute_force(vectors):
    expected = brute(vectors, lambda a, b: int(np.floor(256 * a) @ np.floor(256 * b)), False)
    found = largest_inner_products(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], -r["score"], r["vec_id"]) for r in found] == [(q, s, i) for q in sorted(expected) for s, i in expected[q]]


def test_neighbours_are_nearly_all_found(vectors):
    expected = brute(vectors, lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b), True)
    found = nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect()
    assert len(found) == 5 * len(expected)
    hits = {(r["query_id"], r["vec_id"]) for r in found} & {(q, i) for q, best in expected.items() for _, i in best}
    assert len(hits) >= 0.9 * len(found)


def test_walk_finds_neighbours_in_a_full_shard():
    size = graph_search.GRAPH_ROWS
    rows = np.random.default_rng(3).normal(size=(size, 64)).astype(np.float32)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    links = np.empty((size, graph_search.NEIGHBOURS), np.int64)
    for begin in range(0, size, 512):
        near = rows[begin : begin + 512] @ rows.T
        near[np.arange(len(near)), np.arange(begin, begin + len(near))] = -np.inf
        links[begin : begin + 512] = np.argpartition(-near, graph_search.NEIGHBOURS, axis=1)[:, : graph_search.NEIGHBOURS]
    queries = np.random.default_rng(4).normal(size=(200, 64)).astype(np.float32)
    best = np.argsort(-(queries @ rows.T), axis=1)[:, :5]
    reached = graph_search._walk(queries, rows, graph_search._both_ways(links))
    assert np.mean([np.isin(b, r).mean() for b, r in zip(best, reached)]) >= 0.9


@pytest.mark.parametrize("search", [largest_inner_products, nearest_neighbours])
def test_few_or_no_vectors(vectors, search):
    few = vectors.where("vec_id < 3")
    assert search(few, few.where("vec_id = 0")).count() == 2
    assert search(vectors.where("false"), vectors.where("false")).count() == 0


@pytest.mark.parametrize("search", [largest_inner_products, nearest_neighbours])
def test_queries_reach_the_shards_without_a_broadcast(vectors, search, capsys):
    search(vectors, vectors.where("vec_id % 50 = 0")).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Broadcast" not in plan


def test_conversations_from_quotes(spark):
    mail = [
        (1, 1, 1, "Shall we meet?\n\nOn Monday?", "a"),
        (2, 1, 2, "> Shall we  MEET?\n>\n> On Monday?\nYes.", "b"),
        (3, 1, 3, ">> Shall we meet?\n> Yes.\nGood.", "c"),
        (3, 1, 3, ">> Shall we meet?\n> Yes.\nGood.", "c"),
        (4, 1, 4, "> Never written\n>> On Monday?\nWhat?", "d"),
        (5, 2, 9, "> Yes.\nAnother mailbox", "e"),
        (6, 1, None, "> Yes.", "f"),
        (7, 1, 7, None, "g"),
        (8, 1, 8, "", "h"),
    ]
    found = {r["message_id"]: (r["conversation_id"], r["depth"], r["reply_to"], r["text"]) for r in link_conversations(spark.createDataFrame(mail, MAIL)).collect()}
    assert found == {
        1: (1, 0, None, "Shall we meet?\n\nOn Monday?"),
        2: (1, 1, 1, "Yes."),
        3: (1, 2, 2, "Good."),
        4: (1, 1, 1, "What?"),
        5: (5, 0, None, "Another mailbox"),
        6: (6, 0, None, ""),
        7: (7, 0, None, None),
        8: (8, 0, None, ""),
    }
    assert link_conversations(spark.createDataFrame([], MAIL)).count() == 0


def test_repeated_greetings_and_signatures(spark):
    # Made-up mail.
    mail = [
        (1, 1, 1, "Hi all\n\nThe hall is booked.\n\nBest, Ann"),
        (2, 1, 2, "> The hall is booked.\nYes."),
        (5, 1, 5, "Hi all\n\nThe band has cancelled.\n\nBest, Ann"),
        (6, 1, 6, "> Hi all\n>\n> The band has cancelled.\n>\n> Best, Ann\nOh no."),
        (7, 1, 7, "> Hi all\n>\n> The hall is booked.\n>\n> Best, Ann\nGood."),
        (8, 1, 8, "> The band has cancelled.\nYes."),
        (9, 1, 9, "> Yes.\nThen we need another."),
    ]
    found = link_conversations(spark.createDataFrame(mail, "message_id long, mailbox long, sent long, text string"))
    assert {r["message_id"]: r["reply_to"] for r in found.collect()} == {1: None, 2: 1, 5: None, 6: 5, 7: 1, 8: 5, 9: 8}


def test_messages_without_a_mailbox_share_one(spark):
    # Made-up mail.
    mail = [(1, None, 1, "Is it done?"), (2, None, 2, "> Is it done?\nYes."), (3, 1, 3, "> Is it done?\nNo.")]
    found = link_conversations(spark.createDataFrame(mail, "message_id long, mailbox long, sent long, text string"))
    assert {r["message_id"]: r["reply_to"] for r in found.collect()} == {1: None, 2: 1, 3: None}
