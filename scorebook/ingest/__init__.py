"""Transform provider documents into flat, validated match rows."""
