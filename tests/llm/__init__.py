"""Tests for the corpus operators. All texts, chats and labels are synthetic."""
