"""Tests for the closebook library."""

import pytest

pytest.register_assert_rewrite("tests.support")
