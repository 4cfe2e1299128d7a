"""Tests for the adtally library."""

import pytest

pytest.register_assert_rewrite("tests.support")
