SELECT seq, received_at, reason FROM checked WHERE reason IS NOT NULL AND NOT translated
