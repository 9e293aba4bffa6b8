from types import SimpleNamespace

import pytest

from pricetrail.session import shared_root


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://head:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(session)
