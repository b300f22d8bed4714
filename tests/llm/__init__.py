"""Tests for the corpus operators. All texts, pages and credentials in them are synthetic."""
