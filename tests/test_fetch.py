"""Fetched pages: one question per url, and a defined outcome for everything that can go wrong.  All urls and answers are made up."""

from __future__ import annotations

import pytest

from tillgate.sources.fetch import FetchError, fetch_pages, from_recordings, over_http


def answer(url: str) -> tuple[int, str]:
    """Stands in for the API."""
    if url.endswith("/reset"):
        raise ConnectionResetError
    return (502, "down") if url.endswith("/bad") else (200, f'{{"data": [1], "url": "{url}"}}')


def test_over_http(spark, scratch):
    def counted(url: str) -> tuple[int, str]:
        with open(f"{scratch}/asked", "a") as asked:
            asked.write(url + "\n")
        return answer(url)

    requests = spark.createDataFrame([(i, f"api/orders/{i % 10}") for i in range(20)], "request_id long, url string").repartition(4)
    pages = fetch_pages(requests, over_http(counted))
    assert pages.count() == 20 and {r.outcome for r in pages.collect()} == {"ok"}
    with open(f"{scratch}/asked") as asked:
        assert sorted(asked.read().split()) == [f"api/orders/{i}" for i in range(10)]
    bad = spark.createDataFrame([(1, "api/bad"), (2, "api/reset")], "request_id long, url string")
    with pytest.raises(FetchError, match="502"):
        fetch_pages(bad, over_http(answer))
    assert {r.url: r.outcome for r in fetch_pages(bad, over_http(answer), fail_on_error=False).collect()} == {"api/bad": "http_error", "api/reset": "broken"}


def test_from_recordings(spark):
    recordings = spark.createDataFrame([("a", 200, 30_000, '{"data": [1, 2]}'), ("A", 200, 30_001, '{"data": [1]}'), ("b", None, 5, None), ("c", 404, 5, "{}"),
                                        ("d", 200, 5, '{"data": [1'), ("e", 204, 5, "")], "url string, status_code int, elapsed_ms long, body string")
    requests = spark.createDataFrame([(i, u) for i, u in enumerate([*"aAbcdefa", None])], "request_id long, url string")
    got = {r.request_id: (r.outcome, r.elements, r.body is None) for r in fetch_pages(requests, from_recordings(recordings), fail_on_error=False).collect()}
    assert got == {0: ("ok", 2, False), 1: ("timeout", None, True), 2: ("broken", None, True), 3: ("http_error", None, False), 4: ("invalid_json", None, False),
                   5: ("invalid_json", None, False), 6: ("no_answer", None, True), 7: ("ok", 2, False), 8: ("no_answer", None, True)}
    assert fetch_pages(requests.limit(0), from_recordings(recordings)).isEmpty()
