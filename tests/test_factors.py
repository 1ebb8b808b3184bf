"""Best products of vectors against multiplying all pairs, and the songs suggested from them."""

from __future__ import annotations

import numpy as np
from cadenza.plans import learn


def test_every_listener_gets_all_songs_that_are_left(spark):
    # Listener u has played all songs but u of them, so a listener of everything gets none.
    played = [(f"u{u}", f"s{s}", 1 + s % 3) for u in range(12) for s in range(u, 12)]
    got = learn.song_recommendations(spark.createDataFrame(played, "user_id string, song_id string, plays long"), n=5).collect()
    pairs = {(r.user_id, r.song_id) for r in got}
    assert len(pairs) == len(got) and not pairs & {(u, s) for u, s, _ in played}
    ranks = {u: sorted(r.rank for r in got if r.user_id == f"u{u}") for u in range(12)}
    assert ranks == {u: list(range(1, min(u, 5) + 1)) for u in range(12)}
