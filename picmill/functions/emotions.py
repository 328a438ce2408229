"""Column expressions for facial emotion scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from picmill.schema import EMOTIONS


def emotion_scores(emotions: Column) -> Column:
    """Return the scores as an array in ``EMOTIONS`` order, or null if there is no face."""
    return F.when(emotions.isNotNull(), F.array(*(emotions[name] for name in EMOTIONS)))


def dominant_emotion(emotions: Column) -> Column:
    """Return the name of the highest-scoring emotion, breaking ties by ``EMOTIONS`` order."""
    scores = emotion_scores(emotions)
    position = F.array_position(scores, F.array_max(scores)).cast("int")
    return F.get(F.array(*map(F.lit, EMOTIONS)), position - 1)


def get_emotion_score(emotions: Column, name: Column) -> Column:
    """Return the score for the emotion ``name``, or null if there is no such emotion."""
    return F.coalesce(
        *(F.when(name == emotion, emotions[emotion]) for emotion in EMOTIONS)
    )
