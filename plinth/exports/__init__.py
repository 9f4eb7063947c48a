"""Merge a newer export into tables that jobs have modified since the previous export."""
