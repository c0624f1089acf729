"""Manufacturing quality reports on production, discards and customer complaints."""
