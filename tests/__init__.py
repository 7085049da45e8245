"""Test suite for farelane."""

import pytest

pytest.register_assert_rewrite("tests.support")
