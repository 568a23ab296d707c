"""Account-sharing signals derived from trip timestamps."""
