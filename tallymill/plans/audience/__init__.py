"""Site audience analytics: user demographics and engagement."""
