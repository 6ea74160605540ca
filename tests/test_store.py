"""Test store commits, the checkpoint directory, setup and maintenance."""

import re
import threading
from itertools import count
from types import SimpleNamespace

import pytest
from tests.support import (
    at,
    device,
    log,
)
from weirwatch.jobs import maintenance
from weirwatch.session import get_checkpoint_folder
from weirwatch.tables import (
    ALERT_RULES,
    ENVIRONMENTS,
    GATEWAYS,
    REMOVAL_REQUESTS,
    SENSOR_DATA,
    SENSOR_TYPES,
    SENSORS,
    Table,
)

NUMBERS_TABLE = Table("numbers", "id BIGINT")
OTHERS_TABLE = Table("others", "id BIGINT")


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
