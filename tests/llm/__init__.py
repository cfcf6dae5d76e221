"""Tests for the corpus operators. All texts, chats and credentials in these tests are synthetic."""
