"""How sure a ranking by EPA per dropback is, by resampling games.

A passer's figure rests on few games. Drawing as many games as there are,
with replacement, and computing the figure anew shows how far chance moves
it. All draws of a passer are made in one task from the passer's own games
(one a week at most); only the best value of each draw is shared between
passers, so that the work and the data sent grow with the passers, not with
passers times draws.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passlens.operators.dropbacks import DEFAULT_MIN_ATTEMPTS
from passlens.operators.efficiency import qualify
from passlens.sources.checkpoints import materialize

RESAMPLES = 20_000


def passer_games(dropbacks: DataFrame, min_attempts: int) -> DataFrame:
    """One row per qualifying (QB, Team) with the EPA and dropbacks of each
    game, in the order of the games."""
    keys = [F.col("passer_player_name").alias("QB"), F.col("posteam").alias("Team")]
    games = dropbacks.where(F.col("posteam").isNotNull()).groupBy(*keys, "game_id").agg(
        F.sum("epa").alias("epa"), F.count(F.lit(1)).alias("plays"), F.sum("pass_attempt").alias("attempts")
    )
    # The last digits of a sum depend on the order of its parts; without them draws repeat exactly.
    game = F.struct("game_id", F.round("epa", 9).alias("epa"), "plays")
    rows = games.groupBy("QB", "Team").agg(
        F.count(F.lit(1)).alias("games"), F.sum("plays").alias("dropbacks"),
        F.coalesce(F.sum("attempts"), F.lit(0)).alias("attempts"), F.sort_array(F.collect_list(game)).alias("each"),
    )
    total = F.aggregate("each.epa", F.lit(0.0), lambda total, epa: total + epa)
    return qualify(rows, min_attempts).select(
        "QB", "Team", "games", "dropbacks", (total / F.col("dropbacks")).alias("epa_per_play"),
        F.col("each.epa").alias("game_epa"), F.col("each.plays").alias("game_plays"),
    )


def _draws(rows: pd.DataFrame, resamples: int, seed: int) -> Iterator[np.ndarray]:
    """The resampled values of each row; the same for the same row and seed."""
    for r in rows.itertuples():
        name = np.frombuffer(f"{r.QB}\n{r.Team}".encode(), np.uint8)
        rng = np.random.default_rng([seed, *name])
        drawn = rng.integers(0, len(r.game_epa), (resamples, len(r.game_epa)))
        yield np.asarray(r.game_epa)[drawn].sum(axis=1) / np.asarray(r.game_plays)[drawn].sum(axis=1)


def epa_ranking_certainty(
    dropbacks: DataFrame, min_attempts: int = DEFAULT_MIN_ATTEMPTS, resamples: int = RESAMPLES, seed: int = 1
) -> DataFrame:
    """Per qualifying (QB, Team) of the given dropbacks: games, dropbacks, EPA
    per dropback, the range that holds 95% of the resampled values, and the
    share of resamples in which the row is the best. Ties share a resample,
    so the shares add up to 1. The same plays and seed give the same result."""
    rows = materialize(passer_games(dropbacks, min_attempts))

    def best_of_task(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best, ties = np.full(resamples, -np.inf), np.zeros(resamples, np.int64)
        for batch in batches:
            for values in _draws(batch, resamples, seed):
                ties = np.where(values > best, 1, ties + (values == best))
                best = np.maximum(values, best)
        if ties.any():
            yield pd.DataFrame({"draw": np.arange(resamples), "value": best, "ties": ties})

    found = rows.mapInPandas(best_of_task, "draw long, value double, ties long").groupBy("draw", "value").agg(F.sum("ties").alias("ties"))
    winners = found.groupBy("draw").agg(F.max(F.struct("value", "ties")).alias("best")).select("draw", "best.*").toPandas()
    winners = winners.sort_values("draw")  # one row per resample
    best, ties = winners["value"].to_numpy(), winners["ties"].to_numpy()

    def judged(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            figures = [(*np.quantile(v, (0.025, 0.975)), ((v == best) / ties).mean()) for v in _draws(batch, resamples, seed)]
            ranges = pd.DataFrame(figures, columns=["epa_low", "epa_high", "best_share"], index=batch.index)
            yield pd.concat([batch.drop(columns=["game_epa", "game_plays"]), ranges], axis=1)

    return rows.mapInPandas(
        judged, "QB string, Team string, games long, dropbacks long, epa_per_play double, epa_low double, epa_high double, best_share double"
    )
