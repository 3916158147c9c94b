"""Revenue, guest and rating reports, and invoices."""
