"""A licence-plate reader for greyscale photos, trained on labelled ones.

The plate is the light area of a photo.  Its edges give position, size and
tilt, so it can be drawn upright in a fixed size and cut into eight equal cells:
three letters, a separator and four digits.  That is all that happens in Python.
A logistic regression of Spark ML learns the characters from the cells' pixels
and reads them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramo.functions.plates import NO_TEXTS
from tramo.functions.png import ImageError, grey_pixels
from tramo.operators.udfs import ship_package

CELLS = 8
#: Size of an upright plate, in pixels.
HEIGHT, WIDTH = 20, 128
CELL_PIXELS = HEIGHT * WIDTH // CELLS
#: Photos whose pixels a Python worker holds at a time; they take far more room than the files.
PHOTOS_AT_ONCE = 64
#: Which cells hold letters and which digits; the one between is the separator.
LETTERS, DIGITS = (0, 1, 2), (4, 5, 6, 7)
#: What a cell can show: ten digits, then the letters.
CHARACTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Width of a plate divided by its height; other light areas are no plates.
SHAPE = (4.0, 6.0)
#: The label of a photo that can be learnt from.
LABEL = r"^[A-Z]{3}-[0-9]{4}$"


def _smooth(image: np.ndarray) -> np.ndarray:
    """Mean of each pixel and its eight neighbours."""
    height, width = image.shape
    padded = np.pad(image, 1, mode="edge")
    return sum(padded[y : y + height, x : x + width] for y in range(3) for x in range(3)) / 9


def _split(values: np.ndarray) -> float:
    """The value that best separates dark from light: the largest variance between both."""
    values = np.sort(values, axis=None)
    dark = np.arange(1, len(values))
    light = len(values) - dark
    sums = np.cumsum(values)
    gap = sums[:-1] / dark - (sums[-1] - sums[:-1]) / light
    return values[np.argmax(dark * light * gap**2)]


def _edge(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Slope and height of the line through most of the points."""
    near = np.ones(len(x), bool)
    for _ in range(8):
        line = np.polyfit(x[near], y[near], 1)
        off = np.abs(np.polyval(line, x) - y)
        near = off <= max(1.0, 2 * np.median(off))
    return line


def _sample(image: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Values between pixels; outside the image, those of its border."""
    x = np.clip(x, 0, image.shape[1] - 1.001)
    y = np.clip(y, 0, image.shape[0] - 1.001)
    left, top = x.astype(int), y.astype(int)
    right, down = x - left, y - top
    upper = image[top, left] * (1 - right) + image[top, left + 1] * right
    lower = image[top + 1, left] * (1 - right) + image[top + 1, left + 1] * right
    return upper * (1 - down) + lower * down


def _upright(image: np.ndarray, threshold: float) -> np.ndarray | None:
    """The area lighter than ``threshold``, upright and in fixed size; None unless it has a plate's shape."""
    light = _smooth(image) > threshold
    columns = np.flatnonzero(light.sum(axis=0) >= image.shape[0] // 6)
    if len(columns) < CELLS:
        return None
    top = _edge(columns, light[:, columns].argmax(axis=0))
    bottom = _edge(columns, len(light) - 1 - light[::-1, columns].argmax(axis=0))
    middle = image.shape[1] / 2
    upper, lower = np.polyval(top, middle), np.polyval(bottom, middle)
    tilt = np.arctan((top[0] + bottom[0]) / 2)
    height = (lower - upper) * np.cos(tilt)
    if height < CELLS:
        return None
    across = ((np.arange(HEIGHT) + 0.5) / HEIGHT - 0.5)[:, None] * height

    def drawn(along: np.ndarray) -> np.ndarray:
        x = middle + along * np.cos(tilt) - across * np.sin(tilt)
        y = (upper + lower) / 2 + along * np.sin(tilt) + across * np.cos(tilt)
        return np.where((x >= 0) & (x < image.shape[1]), _sample(image, x, y), 0)

    along = np.arange(-middle, middle, 0.5)
    inside = along[np.median(drawn(along), axis=0) > threshold]
    if not len(inside) or not SHAPE[0] < (inside[-1] - inside[0]) / height < SHAPE[1]:
        return None
    return drawn(np.linspace(inside[0], inside[-1], WIDTH))


def _cells(file: bytes | None) -> list[np.ndarray] | None:
    """The pixels of each letter and digit; empty without a plate, None for an unreadable file."""
    try:
        image = grey_pixels(file or b"").astype(float)
    except ImageError:
        return None
    threshold = _split(_smooth(image))
    plate = _upright(image, threshold)
    if plate is None:  # a light car body: the plate is the lightest part of what is light
        light = image[_smooth(image) > threshold]
        plate = _upright(image, _split(light)) if len(light) > 1 else None
    if plate is None:
        return []
    dark, bright = np.percentile(plate, [5, 80])
    cells = np.split((plate - dark) / max(bright - dark, 1), CELLS, axis=1)
    return [cells[at].ravel().astype(np.float32) for at in LETTERS + DIGITS]


def cut_cells(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The cells of all photos, handed on in parts so that few pixels are held at a time."""
    for files in batches:
        for first in range(0, len(files), PHOTOS_AT_ONCE):
            yield files.iloc[first : first + PHOTOS_AT_ONCE].map(_cells)


def plate_cells(image: Column | str) -> Column:
    """ARRAY<ARRAY<FLOAT>>: the pixels of the plate's seven characters in a photo.

    Empty without a plate, null for a null or unreadable file.
    """
    ship_package()
    return F.pandas_udf(cut_cells, "array<array<float>>")(image)


@dataclass(frozen=True)
class PlateReader:
    """Reads plates such as ``BCD-1234``."""

    model: LogisticRegressionModel

    def read(self, photos: DataFrame) -> DataFrame:
        """``photo_id`` and ``license_plate`` of photos with a unique ``photo_id`` and an ``image``.

        The plate is ``no texts found`` where a photo shows none, and null where
        the file is null or unreadable.
        """
        cells = photos.select("photo_id", plate_cells("image").alias("cells"))
        nothing = F.array_repeat(F.lit(0.0), CELL_PIXELS)
        places = cells.select(
            "photo_id", F.col("cells").isNotNull().alias("readable"), F.posexplode_outer("cells").alias("place", "cell")
        ).withColumn("pixels", array_to_vector(F.coalesce(F.col("cell").cast("array<double>"), nothing)))
        scores = vector_to_array("rawPrediction")
        digit = F.col("place") >= len(LETTERS)
        possible = F.when(digit, F.slice(scores, 1, 10)).otherwise(F.slice(scores, 11, 26))
        best = F.array_position(possible, F.array_max(possible)) + F.when(digit, 0).otherwise(10)
        characters = self.model.transform(places).select(
            "photo_id", "readable", "place", F.substring(F.lit(CHARACTERS), best.cast("int"), 1).alias("character")
        )
        # A photo has seven rows at most.
        in_order = F.array_sort(F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "character"))))
        read = characters.groupBy("photo_id", "readable").agg(F.array_join(in_order["character"], "").alias("text"))
        plate = F.regexp_replace("text", "^(.{3})", "$1-")
        return read.select(
            "photo_id", F.when(F.col("text") != "", plate).when(F.col("readable"), NO_TEXTS).alias("license_plate")
        )


def learn_plates(photos: DataFrame) -> PlateReader:
    """Train a reader on photos with ``image`` and ``plate``.

    Photos without a label or a readable image are left out.
    """
    labelled = photos.where(F.col("plate").rlike(LABEL) & F.col("image").isNotNull())
    cells = labelled.select(
        F.replace("plate", F.lit("-")).alias("text"), F.posexplode(plate_cells("image")).alias("place", "cell")
    )
    character = F.expr("substring(text, place + 1, 1)")
    examples = cells.select(
        (F.instr(F.lit(CHARACTERS), character) - 1).cast("double").alias("label"),
        array_to_vector(F.col("cell").cast("array<double>")).alias("pixels"),
    )
    if not examples.head(1):
        raise ValueError("no labelled photo shows a plate")
    learner = LogisticRegression(featuresCol="pixels", family="multinomial", regParam=0.01, maxIter=30)
    return PlateReader(learner.fit(examples))
