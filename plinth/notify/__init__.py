"""Daily e-mail outboxes. The jobs write messages to a table but do not send them."""
