"""The trained plate reader on photos it has not seen, and the PNG files it reads."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tramo.functions.png import ImageError, grey_pixels
from tramo.operators.plate_reader import PHOTOS_AT_ONCE, cut_cells, learn_plates


def png_file(image, kind=0):
    """A greyscale PNG file whose lines all use the filter ``kind``."""
    image = image.astype(int)
    left = np.pad(image, ((0, 0), (1, 0)))[:, :-1]
    up = np.pad(image, ((1, 0), (0, 0)))[:-1]
    corner = np.pad(image, ((1, 0), (1, 0)))[:-1, :-1]
    near = np.stack([left, up, corner])
    closest = np.abs(left + up - corner - near).argmin(axis=0)
    guess = [0 * image, left, up, (left + up) // 2, np.take_along_axis(near, closest[None], 0)[0]][kind]
    lines = np.pad((image - guess) % 256, ((0, 0), (1, 0)), constant_values=kind).astype(np.uint8)

    def chunk(name, body):
        return struct.pack(">I", len(body)) + name + body + struct.pack(">I", zlib.crc32(name + body))

    header = struct.pack(">IIBBBBB", image.shape[1], image.shape[0], 8, 0, 0, 0, 0)
    parts = chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(lines.tobytes())) + chunk(b"IEND", b"")
    return b"\x89PNG\r\n\x1a\n" + parts


@pytest.mark.parametrize("kind", range(5))
def test_png_filters(kind):
    image = np.random.default_rng(kind).integers(0, 256, (9, 14))
    assert (grey_pixels(png_file(image, kind)) == image).all()


@pytest.mark.parametrize("file", [b"", b"GIF89a", png_file(np.ones((8, 8)))[:50]])
def test_damaged_files(file):
    with pytest.raises(ImageError):
        grey_pixels(file)


def test_photos_without_a_plate(spark, sf001):
    reader = learn_plates(spark.read.parquet(f"{sf001}/plate_photos.parquet").limit(50))
    images = [None, b"cut off", png_file(np.full((48, 136), 90)), png_file(np.eye(20) * 200)]
    photos = spark.createDataFrame(list(enumerate(images)), "photo_id INT, image BINARY")
    rows = reader.read(photos).orderBy("photo_id").collect()
    assert [r["license_plate"] for r in rows] == [None, None, "no texts found", "no texts found"]
    with pytest.raises(ValueError):
        learn_plates(photos.withColumn("plate", F.lit("BCD-1234")))


def test_pixels_are_handed_on_a_few_photos_at_a_time():
    files = pd.Series([None] * (2 * PHOTOS_AT_ONCE + 1))
    assert [len(part) for part in cut_cells(iter([files]))] == [PHOTOS_AT_ONCE, PHOTOS_AT_ONCE, 1]


def test_reads_the_photos_it_learnt_from(spark, sf001):
    photos = spark.read.parquet(f"{sf001}/plate_photos.parquet").where("plate IS NOT NULL").limit(60)
    read = learn_plates(photos).read(photos).join(photos, "photo_id").where("license_plate IS NOT NULL")
    assert read.where("license_plate <> plate").count() <= 1
