"""A small hand-built catalog: ten devices in the four payload layouts.

Catalog rows follow the layout of a typical crop house: chili (CZ), melon (MZ),
lettuce (SZ) and ambient (GZ) nodes, plus one allowlisted code absent from
the catalog.
"""

from __future__ import annotations

from sensorlake import schemas

DEVICES = [(1, 1, "CZ1", None), (2, 2, "CZ2", None), (3, 3, "CZ3", None), (4, 4, "CZ4", None),
           (5, 5, "MZ1", None), (6, 6, "MZ2", None), (7, 7, "SZ12", None), (8, 8, "SZ3", None),
           (9, 9, "SZ4", None), (10, 10, "GZ1", None)]

# Each device sits in a zone with its own code and id; the ambient zone has no plant.
PLANT_OF_ZONE = {1: 1, 2: 1, 3: 1, 4: 1, 5: 2, 6: 2, 7: 3, 8: 3, 9: 3, 10: None}
ZONES = [(i, PLANT_OF_ZONE[i], code, None, None) for i, _, code, _ in DEVICES]

PLANTS = [(1, "Chili", "Tanah", None), (2, "Melon", "Hidroponik", None),
          (3, "Lettuce", "Hidroponik", None)]

SENSORS = [(1, "pH", "", None, 100), (2, "Soil Moisture", "%", None, 10),
           (3, "EC", "mS/cm", None, 100), (4, "Temperature", "°C", None, 10),
           (5, "Humidity", "%", None, 10), (6, "Light", "lux", None, 1)]

ALLOWLIST = ([("CHILI", 1, c) for c in ("CZ1", "CZ2", "CZ3", "CZ4")]
             + [("MELON", 2, c) for c in ("MZ1", "MZ2")]
             + [("LETTUCE", 3, c) for c in ("SZ12", "SZ3", "SZ4")]
             + [("AMBIENT", 4, "GZ1"), ("NFT-LAB", 5, "Probe_NFT_01")])


def frame(spark, name, rows):
    return spark.createDataFrame(rows, schemas.TABLES[name])
