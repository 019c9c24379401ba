from tailback.cli import main

main()
