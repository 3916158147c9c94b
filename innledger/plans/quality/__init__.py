"""Read-only integrity checks and audits. They report issues without rejecting or changing rows."""
