"""Data quality audits that report issues the permissive warehouse jobs would otherwise hide."""
