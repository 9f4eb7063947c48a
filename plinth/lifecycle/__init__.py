"""Status transitions: staff edits, cancellations and change journal replay."""
