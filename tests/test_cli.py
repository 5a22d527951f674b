"""The command line runs a layer against a lake folder."""

from __future__ import annotations

import tempfile
import uuid

from tidemark.__main__ import main

DERBY = "driver=org.apache.derby.jdbc.EmbeddedDriver"


def test_help_and_missing_arguments():
    import pytest

    with pytest.raises(SystemExit) as done:
        main(["--help"])
    assert done.value.code == 0
    with pytest.raises(SystemExit):
        main(["stream", "--lake", "/nowhere"])
