from spintally.cli import main

main()
