[\s\v\x{85}\p{Z}]
