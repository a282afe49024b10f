"""Business parameters given on the command line."""

from __future__ import annotations

import pytest

from growthlens.__main__ import set_parameters
from growthlens.plans import params


def test_parameters_keep_their_types(monkeypatch):
    for name in ("EMAIL_START", "EMAIL_TEST_CAMPAIGNS", "CANCEL_DAYS"):
        monkeypatch.setattr(params, name, getattr(params, name))  # put back after the test
    set_parameters(["EMAIL_START=2025-05-01 00:00:00", "EMAIL_TEST_CAMPAIGNS=(1, 2)", "CANCEL_DAYS=14"])
    assert (params.EMAIL_START, params.EMAIL_TEST_CAMPAIGNS, params.CANCEL_DAYS) == ("2025-05-01 00:00:00", (1, 2), 14)
    with pytest.raises(ValueError):
        set_parameters(["NO_SUCH_NAME=1"])
