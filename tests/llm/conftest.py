from pathlib import Path

import pytest


@pytest.fixture
def folder(request, data_dir) -> Path:
    """Return the parametrized data folder, skipping the test if the optional ``odd`` edge-case data is missing."""
    if request.param == "odd" and not (data_dir / "odd").is_dir():
        pytest.skip("TEST_DATA_DIR has no folder of odd rows")
    return data_dir / request.param
